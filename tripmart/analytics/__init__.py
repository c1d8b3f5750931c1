"""Fact table analytics: routes, demand, revenue, fleet utilization, sketches and the zone network."""
