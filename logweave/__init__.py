"""logweave: proxy access-log analytics on Spark DataFrames.

Raw proxy log lines are parsed into hits, destinations are named by their
organization (for IP literals) or registrable domain (for host names),
advertising and telemetry noise is removed, and the remaining hits are
grouped into per-user, per-destination sessions that feed daily-load and
user-activity reports.

Subpackages:

* ``functions`` - column expressions (tokenizing, IP and time checks, noise words)
* ``operators`` - DataFrame-to-DataFrame steps of the job and its reports
* ``sources``   - readers and writers for logs, caches, rule files and stores
* ``plans``     - whole jobs composed from the operators
* ``streaming`` - Structured Streaming variants of ingestion and sessions
"""

__version__ = "0.1.0"
