"""Network traffic: hourly device profiles and the device classifier."""
