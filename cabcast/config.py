"""Column roles and defaults of the fare model."""

# Categorical model inputs, in design-vector order.
CATEGORICAL = ("destination", "source", "cab_type", "name")

# Weather measures averaged per zone and hour, and their output names.
MEASURES = ("temp", "clouds", "pressure", "rain", "humidity")
MEANS = tuple(f"avg_{m}" for m in MEASURES)

# Numeric model inputs, in design-vector order (all are standardised).
NUMERIC = ("distance",) + MEANS + ("dow_cos", "dow_sin", "hour_cos", "hour_sin")

TARGET = "price"

# The twelve predictors and the target, in the order the model's inputs use.
FEATURE_COLUMNS = CATEGORICAL + ("distance", "hour", "dayofweek") + MEANS + (TARGET,)

# Cycle periods: preparation uses 6 and 24; the model's own stage uses 6 and 23.
# 7 and 24 are the collision-free choice.
PREP_WEEKDAY_PERIOD = 6
PREP_HOUR_PERIOD = 24
MODEL_WEEKDAY_PERIOD = 6
MODEL_HOUR_PERIOD = 23

# High-water mark used before any batch has committed: 2000-01-01 00:00 UTC.
INITIAL_MARK = 946684800.0

MODEL_NAME = "fare_price_model"
