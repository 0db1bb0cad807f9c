"""Streaming jobs that update tables as readings and workbooks arrive.

No job uses a watermark, because corrections can arrive years late and must still be applied.
"""
