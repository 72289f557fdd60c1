"""Models trained on ride data: fares, tariffs, demand, hotspots and anomalies."""
