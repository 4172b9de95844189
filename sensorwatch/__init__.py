"""sensorwatch: fault detection for wind-turbine SCADA telemetry on Apache Spark.

Every stage is a DataFrame transformation: raw CSV exports and loaded readings
become per-turbine series, rolling / lag / calendar features and rule labels;
Isolation Forest and LSTM-autoencoder detectors are fitted and applied across
the cluster; scores are judged with time-aware metrics; new records are scored
in batch or as a stream.
"""

__version__ = "0.1.0"
