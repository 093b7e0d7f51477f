"""End-to-end batch jobs that read an input folder and persist their output."""
