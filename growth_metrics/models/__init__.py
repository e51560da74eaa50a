"""MLlib models of churn, conversion and engagement."""
