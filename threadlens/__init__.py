"""threadlens: forum post and comment analytics on Spark.

Readers return DataFrames, operators extend their plans, and jobs in
``threadlens.plans`` compose them into the reports a data team runs:
extraction of study communities from yearly dumps, activity rankings,
score summaries, statistical tests and score classifiers.  Streaming
variants of the incremental jobs live in ``threadlens.streaming``.
"""

__version__ = "0.1.0"
