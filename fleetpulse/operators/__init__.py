"""DataFrame operators: the ordered per-vehicle pass, alerts, serving views and skew-safe ranking."""
