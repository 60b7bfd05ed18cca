"""Reports on listeners, artists, songs, sessions and traffic."""
