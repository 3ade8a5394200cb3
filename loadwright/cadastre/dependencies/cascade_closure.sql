WITH RECURSIVE listed AS (
    SELECT DISTINCT schema_name, table_name FROM catalog_columns WHERE side = 'target'
), links AS (
    SELECT DISTINCT c.schema_name, c.table_name AS child, c.ref_table AS parent
    FROM catalog_columns c
    JOIN listed t ON t.schema_name = c.schema_name AND t.table_name = c.ref_table
    WHERE c.side = 'target'
), emptied (schema_name, start_table, emptied_table, distance)
USING KEY (schema_name, start_table, emptied_table) AS (
    SELECT schema_name, table_name, table_name, 0 FROM listed
    UNION ALL
    SELECT DISTINCT e.schema_name, e.start_table, l.child, e.distance + 1
    FROM emptied e
    JOIN links l ON l.schema_name = e.schema_name AND l.parent = e.emptied_table
    ANTI JOIN recurring.emptied seen
        ON seen.schema_name = e.schema_name AND seen.start_table = e.start_table
        AND seen.emptied_table = l.child
)
SELECT * FROM emptied
