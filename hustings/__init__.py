"""Election social-media analytics on Spark.

Turns archived and live posts about election candidates into typed post
tables, scores their sentiment with a lexicon, resolves author locations to
regions, and builds daily and cumulative scorecards per candidate and party.

Subpackages:

* ``sources``   -- table readers, selections over the post archive, and sinks
* ``functions`` -- column expressions (text cleaning, sentiment, time parsing)
* ``operators`` -- DataFrame -> DataFrame building blocks (normalisation,
  mention edges, metrics, rankings, geography, report periods)
* ``plans``     -- composite jobs: scorecards, daily and cumulative reports,
  the nightly run and the per-query entry functions
* ``streaming`` -- Structured Streaming ingest of the live post feed
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
