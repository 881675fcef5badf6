"""Storage-independent analytical queries on an orders table.

The table has the columns ``order_id`` (unique), ``customer``, ``region``, ``category``, ``sales``,
``profit`` and ``order_date``; each function requires only those it uses. SQL semantics apply: nulls
form their own group, strings compare exactly, and aggregates ignore nulls. Decimals stay exact.
"""
