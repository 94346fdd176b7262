"""voxflow: voice-command routing on Apache Spark, for tables and streams.

Decode keyed JSON command messages strictly, drop clips too short to use,
transcribe through a pluggable service, route by confidence, translate the
accepted non-English commands, and publish results and quarantined records
to their destinations in one pass. See ``voxflow.plans.routing`` for the
job and README.md for an overview.
"""

__version__ = "0.1.0"
