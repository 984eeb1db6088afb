"""Batch-and-streaming DataFrame operators: records, rules, velocity, alerts, profiles, synthesis."""
