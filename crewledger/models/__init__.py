"""Machine learning jobs on the warehouse tables: risk scoring, forecasting, clustering and anomaly detection."""
