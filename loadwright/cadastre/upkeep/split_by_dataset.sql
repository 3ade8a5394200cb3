WITH RECURSIVE children AS (
    SELECT 2 AS turn, 'basket_registry' AS table_name, t_id, dataset AS parent FROM basket_registry
    UNION ALL SELECT 3, 'springs', t_id, t_basket FROM springs
    UNION ALL SELECT 4, 'readings', t_id, spring FROM readings
), owned AS (
    SELECT t_id AS old_dataset, 1 AS turn, 'dataset_registry' AS table_name, t_id AS old_t_id,
        NULL::BIGINT AS old_parent
    FROM dataset_registry
    UNION ALL
    SELECT o.old_dataset, c.*
    FROM owned o JOIN children c ON c.turn = o.turn + 1 AND c.parent = o.old_t_id
), keyed AS (
    SELECT *, row_number() OVER (PARTITION BY old_dataset ORDER BY turn, old_t_id) AS t_id
    FROM owned
)
SELECT k.old_dataset, k.t_id, k.table_name, k.old_t_id, p.t_id AS parent_id, f.t_id AS feeds,
    s.feeds AS old_feeds
FROM keyed k
LEFT JOIN keyed p ON p.turn = k.turn - 1 AND p.old_t_id = k.old_parent
LEFT JOIN (SELECT 3 AS turn, t_id, feeds FROM springs) s ON s.turn = k.turn AND s.t_id = k.old_t_id
LEFT JOIN keyed f ON f.turn = k.turn AND f.old_dataset = k.old_dataset AND f.old_t_id = s.feeds
