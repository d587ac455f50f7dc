"""Calculate truck drivers' fuel-saving and distance bonuses from trip reports with Spark."""
