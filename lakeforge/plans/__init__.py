"""Multi-step jobs that write data: landing, extraction, reloads, audit and replay."""
