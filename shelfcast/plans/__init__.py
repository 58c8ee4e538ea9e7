"""Runnable jobs: one function of ``(spark, data_root)`` per query, and the
end-to-end forecasting pipelines built from the operators."""
