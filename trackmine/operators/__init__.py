"""DataFrame operators: cleaning, detection, sampling, validation, audit and scenes."""
