"""Telemetry for past and running transfers: manifests, restarts, rates, failures and forecasts."""
