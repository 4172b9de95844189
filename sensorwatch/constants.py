"""Names and settings shared by the detection jobs."""

# The ten model features, in the order every saved model expects them.
MODEL_FEATURES = [
    "wind_speed_m_s",
    "lv_activepower_kw",
    "theoretical_power_curve_kwh",
    "power_deviation",
    "capacity_factor",
    "power_rolling_mean_1h",
    "power_rolling_std_1h",
    "power_delta",
    "hour",
    "month",
]

# The three raw measures of a reading.
WIND = "wind_speed_m_s"
POWER = "lv_activepower_kw"
THEORETICAL = "theoretical_power_curve_kwh"

# Columns the CSV exports must provide after header normalisation.
REQUIRED_EXPORT_COLUMNS = ["date_time", "wind_speed_m_s", "lv_activepower_kw", "theoretical_power_curve_kwh"]

# Derived feature columns, in the order the feature table lists them.
FEATURE_COLUMNS = [
    "power_rolling_mean_1h",
    "power_rolling_std_1h",
    "wind_rolling_mean_24h",
    "power_deviation",
    "capacity_factor",
    "hour",
    "day_of_week",
    "month",
    "power_lag_1",
    "power_delta",
]

# The thirteen columns that must be present for a series row to be kept.
COMPLETENESS_COLUMNS = [
    "wind_speed_m_s",
    "lv_activepower_kw",
    "theoretical_power_curve_kwh",
    "power_rolling_mean_1h",
    "power_rolling_std_1h",
    "wind_rolling_mean_24h",
    "power_deviation",
    "capacity_factor",
    "hour",
    "day_of_week",
    "month",
    "power_lag_1",
    "power_delta",
]

RATED_POWER_KW = 3600.0   # divisor of the capacity factor, the same for every turbine
SHORT_FRAME_ROWS = 6      # previous rows in the "1h" frame (7 rows with the current one)
LONG_FRAME_ROWS = 144     # previous rows in the "24h" frame (145 rows with the current one)

# Rule-label limits; every comparison is strict.
DEVIATION_LIMIT_KW = -500.0
NEGATIVE_POWER_LIMIT_KW = -10.0
SUDDEN_DROP_LIMIT_KW = -1000.0

# Logger time format of the `date_time` text.
LOGGER_TIME_FORMAT = "dd MM yyyy HH:mm"

# Isolation Forest settings of the detection job.
FOREST_TREES = 200
FOREST_SAMPLE_SIZE = 256
FOREST_SEED = 42
CONTAMINATION = 0.05
EULER_GAMMA = 0.5772156649

# LSTM autoencoder settings of the detection job.
SEQUENCE_LENGTH = 48
LSTM_HIDDEN = 64
LSTM_LATENT = 16
LSTM_LAYERS = 2
LSTM_DROPOUT = 0.2
LSTM_EPOCHS = 50
LSTM_BATCH = 128
LSTM_LEARNING_RATE = 1e-3

# Rows per block for the blocked series windows; bounds the rows one task holds.
BLOCK_ROWS = 8192
# Rows of one series that one task takes as a whole (19 years of ten-minute readings); longer series are cut into blocks of as many.
SERIES_ROWS = 1_000_000
