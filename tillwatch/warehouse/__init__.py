"""The warehouse star schema and the jobs that load, correct and publish it."""
