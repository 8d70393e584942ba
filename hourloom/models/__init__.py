"""MLlib models for forecasting, scoring and estimation, trained without sampling."""
