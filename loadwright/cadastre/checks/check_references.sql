WITH dangling (table_name, column_name, missing_key) AS (
    SELECT 'basket_config', 'dataset_t_id', c.dataset_t_id
    FROM basket_config c ANTI JOIN dataset_config p ON p.t_id = c.dataset_t_id
    UNION ALL
    SELECT 'spring_mirror', 't_basket', c.t_basket
    FROM spring_mirror c ANTI JOIN basket_config p ON p.t_id = c.t_basket
    UNION ALL
    SELECT 'spring_mirror', 'kind', c.kind
    FROM spring_mirror c ANTI JOIN spring_kinds p ON p.t_id = c.kind
    UNION ALL
    SELECT 'spring_mirror', 'feeds', c.feeds
    FROM spring_mirror c ANTI JOIN spring_mirror p ON p.t_id = c.feeds
    UNION ALL
    SELECT 'reading_mirror', 'spring', c.spring
    FROM reading_mirror c ANTI JOIN spring_mirror p ON p.t_id = c.spring
)
SELECT *, count(*) AS child_rows FROM dangling WHERE missing_key IS NOT NULL GROUP BY ALL
