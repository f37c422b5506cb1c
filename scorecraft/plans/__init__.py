"""Jobs: each public function reads the input tables from a folder and returns a DataFrame."""
