{{alcohol_crashes_per_zip}}
