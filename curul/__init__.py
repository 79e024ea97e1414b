"""curul: Spark jobs that turn scraped legislator profiles into flat feature tables.

The package is organised by the kind of work a job does:

- ``sources``   reading and writing profile snapshots and vocabulary tables;
- ``functions`` reusable column expressions (text clean-up, list parsing, rule matching);
- ``operators`` DataFrame-to-DataFrame steps (encoding, list repair, features, pages, quality);
- ``plans``     the assembled feature pipeline and the named jobs built on it;
- ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
