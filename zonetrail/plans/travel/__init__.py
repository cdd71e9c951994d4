"""User travel between cities: stays, home cities, trips and distances."""
