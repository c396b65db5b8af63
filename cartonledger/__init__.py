"""Weekly inventory allocation reconciliation on Spark.

A distributor's branches receive allocation forms (spreadsheets with one tab
per product line and a block of leader columns per warehouse), extra
allocations, a sales report and a salesperson roster every week.  This package
turns those inputs into one balance per branch, week, product sheet, SKU, team
leader and warehouse location::

    total = Saturday allocation + Wednesday allocation + additional - cartons sold

Every step is a ``DataFrame -> DataFrame`` function, so all branches and weeks
run as one distributed plan.  Layout:

``functions``  column expressions (lenient numbers, pack sizes, cartons, ...)
``sources``    input tables with fixed schemas and the XLSX workbook decoder
``operators``  building blocks: form versions, sheets, headers, sales, ...
``plans``      composite jobs: balance, leader report, summaries, checks
``sinks``      partitioned report tables, workbook export, incremental tables
``streaming``  Structured Streaming versions of the sales and form jobs
``run``        one function per job taking ``(spark, input_folder)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
