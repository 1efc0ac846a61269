"""Models trained on historical orders to impute missing values and detect anomalies."""
