"""fundscope: outcome analytics for crowdfunding projects on Apache Spark.

The package turns raw scraped campaign rows and zipped CSV exports into a
clean project table, answers grouped profile and distribution queries over
it, splits it into leak-safe train/test/validation parts, encodes the
categorical keys as staged regularised effects (with a penalty sweep that
scans the rows once per split), and fits and scores classifiers on those
effects.  Every job is expressed with DataFrame / SQL / MLlib APIs so the
work is partitioned and shuffled by Spark.

Subpackages:

* ``functions`` - column expressions with precise numeric and text rules.
* ``sources``   - readers for the campaign table and the export archives.
* ``operators`` - reusable DataFrame operators (profiles, distributions,
  order statistics, sampling, effect encoding, text scoring, metrics).
* ``models``    - classifiers on the encoded effects (MLlib and custom).
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - incremental and Structured Streaming jobs.
"""

__version__ = "0.1.0"
