"""matchlab: football match analytics on Spark.

Reads nested competition, match and event feeds, cuts each match into
possession phases and player spells, computes per-team performance metrics,
builds team-versus-opponent model tables, and trains, tunes, compares and
explains models of the match result with Spark ML.

Subpackages:

* ``sources``    - declared schemas and readers/writers of the feeds and snapshots
* ``functions``  - column expressions shared by the jobs (clock parsing, flags,
                   run ids, fold hashes)
* ``operators``  - DataFrame-to-DataFrame steps: cleaning, possession features,
                   metrics, model tables, measures, densities
* ``learning``   - Spark ML learners, tuning, cross-validated benchmarks and
                   model explanations
* ``streaming``  - Structured Streaming and incremental versions of the jobs
* ``plans``      - end-to-end jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
