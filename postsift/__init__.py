"""postsift: decide, at table scale, which keyword-found posts are really about a market topic.

The library is organised the way a Spark job is written:

- ``sources``   readers for the post tables and the small lookup tables;
- ``functions`` Column -> Column building blocks (text cleaning, label codes, vector access);
- ``operators`` Spark ML stages (Transformers / Estimators) that compose into saveable pipelines;
- ``plans``     the jobs themselves: each takes a SparkSession and a data folder and returns a DataFrame;
- ``streaming`` the same scoring model run over files as they arrive.
"""

__version__ = "0.1.0"
