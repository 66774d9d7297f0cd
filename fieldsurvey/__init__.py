"""Environmental field-survey analytics on Spark.

Curates survey-form exports (visits, crews, readings, collections and
filters) into cleaned and joined tables, then summarises sampling effort,
site coverage, data quality and measurement distributions, and reshapes
sequence read-count matrices.  Every operator is a DataFrame-to-DataFrame
function built from Spark's own operators.
"""

__version__ = "0.1.0"
