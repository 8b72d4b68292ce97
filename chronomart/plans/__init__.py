"""The star-schema models, the build jobs that publish them, and analyses over them."""
