WITH RECURSIVE points AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS axis, unnest(point) AS x FROM points
), starts AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster
    FROM points QUALIFY cluster < 16
), centroids(step, cluster, axis, centre) AS (
    SELECT 0, cluster, axis, x FROM starts JOIN components USING (vec_id)
    UNION ALL
    SELECT step + 1, cluster, axis, coalesce(((total - (total % size + size) % size) // size)::BIGINT, centre)
    FROM centroids LEFT JOIN (
        SELECT cluster, axis, sum(x) AS total, count(*) AS size
        FROM components JOIN (
            SELECT vec_id, cluster FROM components JOIN centroids USING (axis) GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((x - centre) * (x - centre)), cluster) = 1
        ) USING (vec_id)
        GROUP BY cluster, axis
    ) USING (cluster, axis)
    WHERE step < 3
), assigned AS (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM components JOIN centroids USING (axis) WHERE step = 3 GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), digests AS (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids WHERE step = 3 GROUP BY cluster
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned JOIN digests USING (cluster)
