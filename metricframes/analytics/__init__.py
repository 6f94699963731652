"""Analytics on collected metrics: latency, resources, volume and failures."""
