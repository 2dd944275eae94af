"""Vehicle-rental and support-ticket reporting on Spark.

Every report is a function ``report(spark, source, settings)`` that returns a DataFrame.
``source`` specifies the table locations (see :mod:`forecourt.sources.tables`) and ``settings``
holds the reporting date and the business rules (see :mod:`forecourt.settings`).
"""

from forecourt.settings import EXAMPLE, CountingRules, Region, Settings

__all__ = ["EXAMPLE", "CountingRules", "Region", "Settings"]
