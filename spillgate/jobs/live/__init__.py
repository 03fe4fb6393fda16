"""Streaming jobs that update tables incrementally as records arrive.

Each job stores its checkpoint, state and tables under `output`. A rerun with the same output resumes
from the checkpoint. Set `every` to a trigger interval, such as "30 seconds", to keep the job running.
No job uses a watermark, so records are processed however late they arrive.
"""
