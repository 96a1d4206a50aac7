"""Models trained on the loaded tables: anomalies, customer predictions, demand and catalogue."""
