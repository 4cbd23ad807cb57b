"""Shop operators: functions from shop tables to DataFrames.

Next to the modules lie plain SQL statements (``<query>.sql``) stating what
each query returns; see ``shoplens.reference``.
"""
