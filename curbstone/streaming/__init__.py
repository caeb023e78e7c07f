"""Streaming jobs that update their results incrementally as deliveries or extract files arrive.

None of them uses a watermark: corrections can arrive years late, and every delivery must be counted exactly once.
"""
