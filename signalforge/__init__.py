"""signalforge: market-news and social-post sentiment signals, and the training data behind them, as Spark jobs.

Modules:
  sources    -- readers and writers for the landed tables, the post topic and the signal sink
  functions  -- column expressions shared by the jobs (strict JSON, Python white space, templates, UTC time)
  operators  -- DataFrame -> DataFrame steps, usable on batch and streaming frames where stateless
  plans      -- whole jobs over a folder of tables, one function per job
  streaming  -- Structured Streaming jobs with checkpointed state
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
