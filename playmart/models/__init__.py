"""Graph analytics and machine learning models built on the activity log."""
