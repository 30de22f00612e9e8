"""The batch jobs. Each stage reads the previous stage's output from the workspace."""
