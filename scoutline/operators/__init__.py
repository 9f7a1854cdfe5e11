"""Jobs over stored tables: feature engineering, profiling, training data, scoring, evaluation and explainability."""
