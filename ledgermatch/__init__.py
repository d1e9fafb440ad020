"""Ledger reconciliation on Spark.

Matches a company's purchase register against the tax portal's record of the
same invoices, labels every line with one outcome and totals the tax by label,
supplier, invoice and fiscal year.  It also counts greeting boxes on stored
page captures and rolls a count log up by day, month and year.

Everything is expressed with DataFrame operations so that Catalyst plans it and
the work is partitioned across the cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
