WITH folded AS (
    SELECT *,
        translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM catalog_columns
), targets AS (FROM folded WHERE side = 'target'
), mirrors AS (FROM folded WHERE side = 'mirror')
SELECT schema_name, table_name, '' AS column_name, 'no_target' AS problem
FROM mirrors ANTI JOIN targets USING (schema_name, table_name)
UNION
SELECT schema_name, table_name, column_name, 'unknown_column'
FROM (FROM mirrors SEMI JOIN targets USING (schema_name, table_name))
ANTI JOIN targets USING (schema_name, table_name, plain)
UNION
SELECT schema_name, table_name, m.column_name, 'type_differs'
FROM mirrors m JOIN targets t USING (schema_name, table_name, plain)
WHERE m.data_type <> t.data_type
UNION
SELECT schema_name, table_name, column_name, 'missing_required'
FROM (FROM targets SEMI JOIN mirrors USING (schema_name, table_name))
ANTI JOIN mirrors USING (schema_name, table_name, plain)
WHERE is_required AND default_value IS NULL
