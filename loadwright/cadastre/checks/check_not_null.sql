WITH counts (table_name, column_name, filled_rows, table_rows) AS (
    SELECT 'dataset_config', 't_id', count(t_id), count(*) FROM dataset_config
    UNION ALL SELECT 'basket_config', 't_id', count(t_id), count(*) FROM basket_config
    UNION ALL SELECT 'basket_config', 'topic', count(topic), count(*) FROM basket_config
    UNION ALL SELECT 'spring_mirror', 't_id', count(t_id), count(*) FROM spring_mirror
    UNION ALL SELECT 'spring_mirror', 't_basket', count(t_basket), count(*) FROM spring_mirror
    UNION ALL SELECT 'spring_mirror', 'spring_no', count(spring_no), count(*) FROM spring_mirror
    UNION ALL SELECT 'reading_mirror', 't_id', count(t_id), count(*) FROM reading_mirror
    UNION ALL SELECT 'reading_mirror', 'spring', count(spring), count(*) FROM reading_mirror
    UNION ALL SELECT 'reading_mirror', 'metric', count(metric), count(*) FROM reading_mirror
    UNION ALL SELECT 'spring_patches', 'spring_no', count(spring_no), count(*) FROM spring_patches
    UNION ALL SELECT 'spring_patches', 't_basket', count(t_basket), count(*) FROM spring_patches
    UNION ALL SELECT 'reading_feed', 'spring_no', count(spring_no), count(*) FROM reading_feed
    UNION ALL SELECT 'reading_feed', 'metric', count(metric), count(*) FROM reading_feed
)
SELECT table_name, column_name, table_rows - filled_rows AS null_rows, table_rows
FROM counts WHERE filled_rows < table_rows
