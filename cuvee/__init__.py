"""cuvee: feature engineering, classification and prediction monitoring for tabular
wine-quality and iris data, expressed as Spark DataFrame jobs.

Subpackages:

* ``functions``  column expressions (keyed uniform draws, NaN handling, binning, text cleaning)
* ``sources``    table readers, the CSV upload parser, keyed feature tables and the prediction log
* ``operators``  DataFrame -> DataFrame building blocks (profiling, cleaning, quantiles, keys,
                 validation, neighbours, trees, evaluation, synthetic rows)
* ``plans``      the jobs a data team runs: backfills, training, scoring, monitoring, reports
* ``streaming``  incremental versions of the ingest and monitoring jobs
"""

__version__ = "0.1.0"
