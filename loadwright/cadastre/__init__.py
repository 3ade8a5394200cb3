"""Jobs that apply the library to a cadastre of water springs.

Every job takes `(spark, data_dir)`, where `data_dir` holds one `<table>.parquet` for each table in
`tables`, and returns a DataFrame. Writes go to a working copy, so `data_dir` is never modified.
The `.sql` files next to the jobs independently define the expected results; see `statements`.
"""
