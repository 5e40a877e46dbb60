"""Business reports on evaluations, evaluation history and borrowers."""
