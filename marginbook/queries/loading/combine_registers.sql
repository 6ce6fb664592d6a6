-- uses: register_load
SELECT * FROM register_load
