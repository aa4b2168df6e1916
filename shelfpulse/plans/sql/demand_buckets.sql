SELECT store, dept, volume_bucket, stability_bucket FROM quadrants
