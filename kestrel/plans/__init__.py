"""The analyses as functions of input DataFrames, with reference SQL
(``*_sql.py``) that states independently what each one returns."""
