"""farebox: Spark jobs for taxi meter records.

The library turns monthly trip files whose schemas drift into one canonical
table, cleans it, joins it to the zone lookup and reports demand. Every
operator is a plain function over Spark DataFrames or Columns built from
Spark's own expressions, so Catalyst can prune, push down and fuse them.

Packages:

* ``farebox.functions`` - Column -> Column expressions (codes, calendar, paths).
* ``farebox.operators`` - DataFrame -> DataFrame operators.
* ``farebox.sources``   - readers, file listing and sinks.
* ``farebox.plans``     - jobs and reports over a folder of trip tables.
* ``farebox.streaming`` - Structured Streaming versions of the jobs.
* ``farebox.settings``  - session settings sized for the input volume.

Run a job with ``python -m farebox <job> ...`` (see ``farebox.__main__``).
"""

__version__ = "0.1.0"
