"""trackmine: mine driving scenarios from 10 Hz highway vehicle trajectories with Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``   read raw text recordings, typed observation tables and stored samples;
* ``operators`` clean tracks, detect car following, on-ramp merges and lane cut-ins, cut
  five-second samples, validate and audit them, and derive scene tables for display;
* ``plans``     chain the operators into the batch job and its reports;
* ``streaming`` run the batch job incrementally as recordings are announced.

Every key includes ``recording_id``, so many recordings are processed in one job and
never mix.
"""

from trackmine.config import CleanConfig, DetectConfig, SampleConfig, ValidateConfig

__all__ = ["CleanConfig", "DetectConfig", "SampleConfig", "ValidateConfig"]
