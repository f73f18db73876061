"""cardsentry: card-transaction screening on Spark.

Screens card purchases for three kinds of fraud signal -- a banned country, the
time of day, and per-card velocity (a running count that resets every fixed
period) -- and routes every transaction to a *flagged* or a *processed*
output with the reason for each flag.  The same DataFrame functions serve
batch tables and Structured Streaming queries.

Package layout:

* ``functions`` -- column expressions (time windows, the card hash, exact
  money sums, the JSON wire format).
* ``sources`` -- reading the raw record log and the landed tables, decoding
  and quarantining payloads, encoding wire records, writing sinks.
* ``operators`` -- the screening rules and per-card operators.
* ``plans`` -- whole pipelines and reports built from the operators, and the
  named jobs that run them over a folder of tables.
* ``streaming`` -- the stateful streaming versions of the jobs.
"""

__version__ = "0.1.0"
