"""DataFrame -> DataFrame operators, one module per area of work.

Each ``*_sql.py`` module beside an operator module states the same results
as DuckDB SQL; the tests run both and compare.
"""
