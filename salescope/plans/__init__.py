"""Plans that compose operators into jobs, and the tables those jobs publish."""
