"""recordsmith: PySpark jobs that turn messy records into analysis-ready tables.

Four workloads share one package:

* survey panels (``plans.survey``): harmonise pre- and post-election survey waves
  and flag voters who switched;
* record linkage (``plans.linkage``): find spelling variants of restaurants by
  blocked fuzzy matching and rewrite inspection rows to one spelling;
* listing extraction (``plans.listings``): turn fetched web pages into a typed
  listing table;
* regression selection (``plans.regression``): fit, select and evaluate linear
  models from one distributed aggregation of moments.

Every job is a function of DataFrames (or of a SparkSession and a folder of
Parquet tables) that returns a DataFrame; nothing is collected to the driver
except small, fixed-size summaries.
"""

__version__ = "0.1.0"
