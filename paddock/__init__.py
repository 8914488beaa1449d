"""paddock: race-form analytics on Spark.

Turns stored result and race-card pages into typed tables, builds point-in-time
form features for runners, riders and trainers, trains and backtests boosted-tree
models on MLlib, and publishes per-race rankings with win, place and podium
probabilities. Every step is a DataFrame job.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
