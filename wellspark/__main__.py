from wellspark.cli import main

main()
