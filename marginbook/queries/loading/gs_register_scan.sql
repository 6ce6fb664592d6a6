-- uses: register_load
SELECT * FROM register_load WHERE project_type = 'GS'
