"""Streaming jobs that update their results incrementally as files arrive.

No job uses a watermark, so late data is never dropped. Each job class can run continuously.
Its ``stream_*`` function processes the available files and returns the stored result;
calling it again with the same ``output_dir`` processes only new files.
"""
