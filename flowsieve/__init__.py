"""flowsieve: anomaly detection over network flows as Spark DataFrame jobs.

The library selects a trusted baseline of flows from labelled history, scores
every flow for bursts on its edge (batch and Structured Streaming) and for its
distance from clusters of normal behaviour, calibrates those scores as
empirical p-values, fuses them, and evaluates detectors over parameter grids
with exact ranking and threshold metrics.

Sub-packages:

* ``sources``   -- Parquet flow captures, dataset profiles and CSV reports.
* ``functions`` -- column expressions (edge keys, numeric coercion, the burst
  statistic, vector arithmetic).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs composed from operators.
* ``streaming`` -- the incremental burst scorer.
"""

__version__ = "0.1.0"
