"""cartonwise: learn each product's packed weight and box size from carrier invoices, on Spark.

The package is a set of DataFrame -> DataFrame operators grouped by stage:

* ``sources``   - readers for the raw feeds, the postage workbooks and published CSV files.
* ``functions`` - column expressions shared by the operators (text numbers, dimension text,
                  unit-of-measure codes, dates, rounding).
* ``operators`` - the table-level steps: conforming carrier feeds, attributing parcels to SKUs,
                  cleaning, outlier repair, box prediction, compliance, sales, costs, drift, reports.
* ``plans``     - the weekly jobs that chain the operators and publish their outputs.
* ``streaming`` - incremental versions of the loaders and charge aggregations.
* ``jobs``      - one function per named query, taking ``(spark, input_dir)``.
"""

from cartonwise.config import RunConfig

__all__ = ["RunConfig"]
