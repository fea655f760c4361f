"""Business reports. Facts are pre-aggregated before dimension joins wherever that does not change the result."""
